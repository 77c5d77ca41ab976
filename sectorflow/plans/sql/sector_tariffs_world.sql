-- The world's sector rows of the default year.
SELECT * FROM ${yearly_world_sectors} WHERE year = 2023
