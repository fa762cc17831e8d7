"""Generic DataFrame operators, parameterised by column name and independent of the fund domain."""
