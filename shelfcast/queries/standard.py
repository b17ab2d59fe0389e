"""Settings for the predefined queries, based on the plan week starting Thursday 6 February 2020."""

from datetime import date

from shelfcast.arguments import Period

FIRST_DAY = date(2020, 2, 6)
WEEK = Period.week(FIRST_DAY)
HORIZON = Period(FIRST_DAY, 3)
HISTORY = Period.before(FIRST_DAY, 35)

NEXT_WEEK = Period.week(date(2020, 2, 13))
BACKTEST = Period(date(2020, 1, 23), 21)

REPORT_PRODUCT_ID = 2
RERUN_PRODUCT_ID = 6
RERUN_BRANCH_ID = 3
