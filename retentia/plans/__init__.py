"""Jobs: compositions of operators from raw tables to published results.

Each job function takes (spark, base) where base is the folder holding the
raw tables, and returns a lazy DataFrame.
"""
