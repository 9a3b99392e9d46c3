WITH posts AS (
  SELECT id_origen, descarga_id,
    list_transform(
      [regexp_extract(contenido, '(?is)<h1(\s[^>]*)?>.*?</h1\s*>'),
       regexp_extract(contenido, '(?is)<h2(\s[^>]*)?>.*?</h2\s*>'),
       regexp_extract(contenido, '(?is)<p(\s[^>]*)?>.*?</p\s*>')],
      lambda markup: trim(regexp_replace(
        regexp_replace(markup, '<[^>]*>', '', 'g'), '([ \t\r\n]|&nbsp;)+', ' ', 'g'), ' ')) AS texts
  FROM descargas WHERE fuente = 'ipc_online'
),
parts AS (
  SELECT *, regexp_extract(texts[1], '(\pL+) ([0-9]{4})', ['word', 'digits']) AS title,
    regexp_extract_all(texts[3], '[0-9]+,[0-9]+') AS figures
  FROM posts
)
SELECT id_origen, make_date(TRY_CAST(title.digits AS INT), mes, 1) AS fecha,
  replace(rtrim(texts[2], '%'), ',', '.')::DOUBLE AS variacion_mensual,
  replace(figures[2], ',', '.')::DOUBLE AS variacion_interanual,
  replace(figures[3], ',', '.')::DOUBLE AS variacion_acumulada, descarga_id
FROM parts
JOIN month_names ON lower(nombre) = lower(title.word)
WHERE regexp_full_match(texts[2], '-?[0-9]+([.,][0-9]+)?%?') AND len(figures) >= 3
QUALIFY descarga_id = min(descarga_id) OVER (PARTITION BY id_origen, fecha)
