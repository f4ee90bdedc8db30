"""Reports on stored jobs and skill tags. Each takes DataFrames and returns a DataFrame.

Unless a report states otherwise, strings are compared exactly and null is a distinct value.
"""
