-- The levels of the train split, numbered by code point.
SELECT column_name, level_index, level FROM train_levels
