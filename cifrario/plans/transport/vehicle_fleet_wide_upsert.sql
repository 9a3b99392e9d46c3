SELECT * EXCLUDE (fuente) FROM provinces_across WHERE fuente = 'parque'
