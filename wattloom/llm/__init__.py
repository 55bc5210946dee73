"""Text preprocessing operators for language model training. Nothing else depends on them.

Operators select their input by column name. Those that return one row per input row pass other
columns through, overwriting any column that has the same name as an output column.
"""
