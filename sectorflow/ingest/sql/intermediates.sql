-- The products whose imports pay no tariff.
SELECT hs6 FROM ${use_classes} WHERE category = 'Intermediate' AND hs6 <> ''
