"""Tables updated incrementally from batch loads or streams, including arbitrarily late-arriving data."""
