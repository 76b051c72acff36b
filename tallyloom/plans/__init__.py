"""Named analyses over the person table, each returning a lazy DataFrame."""
