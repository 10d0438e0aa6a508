"""Reports and models, each implemented as a function from DataFrames to a DataFrame."""
