-- Every text used as a day that is a real date in one of the two accepted forms.
SELECT text, try_strptime(replace(trim(text, ' '), '-', ''), '%Y%m%d')::DATE AS day
FROM (SELECT remain_day FROM stock_message
      UNION SELECT first_day FROM plan_call
      UNION SELECT first_analyze_day FROM plan_call) AS texts (text)
WHERE regexp_full_match(text, ' *([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}) *') AND day >= DATE '0001-01-01'
