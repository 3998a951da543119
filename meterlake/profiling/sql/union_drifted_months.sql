SELECT * EXCLUDE (layout, ano, mes) FROM any_yellow
