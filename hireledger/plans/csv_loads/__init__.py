"""Loading headerless CSV files: dry runs, loads, migrations, merges and comparisons."""
