-- The lines that count as trade.
SELECT * FROM ${readable_lines} WHERE indicator <> 'Rexports'
