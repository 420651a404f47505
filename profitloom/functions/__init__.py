"""SQL expression builders for cleaning and parsing strings, numbers and timestamps.

Each function takes Spark SQL expression strings, usually column names, and returns an expression
string. They compose inside `selectExpr`, `where` and SQL lambdas, and run entirely in the JVM.
Values that come from settings or data must be escaped with `text.literal` first.
"""
