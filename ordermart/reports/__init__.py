"""Reports built on the data layers. Each report is a function that takes DataFrames and returns a DataFrame."""
