"""Jobs that wire the operators to a data folder and a table store."""
