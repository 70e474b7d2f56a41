"""DataFrame operators. Each takes a ``Tables`` bundle (or DataFrames) plus parameters and returns DataFrames."""
