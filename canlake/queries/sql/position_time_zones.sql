WITH positions AS {{position_fixes}}
SELECT * FROM {{zoned_positions}}
