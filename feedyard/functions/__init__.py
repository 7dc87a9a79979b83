"""Column expressions: typed JSON values, CSV fields and UTC calendar periods."""
