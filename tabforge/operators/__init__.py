"""DataFrame operators and estimators. Each takes and returns DataFrames; fitted
state that grows with the data stays a DataFrame, never a driver-side object."""
