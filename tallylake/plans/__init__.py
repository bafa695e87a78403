"""The semantic layer: translates requests in business terms, questions and SQL text into DataFrames."""
