"""Table operators over waste records: each takes and returns DataFrames."""
