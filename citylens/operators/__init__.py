"""Report steps and analyses over DataFrames: each function takes and returns DataFrames."""
