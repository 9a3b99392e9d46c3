SELECT * EXCLUDE (hoja) FROM price_blocks WHERE hoja = 2
