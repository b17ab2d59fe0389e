"""DataFrame transformations.

Raw tables may contain any number of duplicate keys, and a single product may appear in every store. Operators
therefore aggregate raw rows first, and only apply window functions or collect arrays over groups whose size is
bounded by the calendar (days per series) or the catalog (products per store). Operations across all stores
for one product go through :mod:`shelfcast.operators.skew`.
"""
