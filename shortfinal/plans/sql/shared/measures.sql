[intensidadeventokm, temperatura, radiacao, iddireccvento,
 precacumulada, intensidadevento, humidade, pressao]
