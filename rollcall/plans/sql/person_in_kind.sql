-- uses: price_deflators
SELECT folioviv, foliohog, numren, anio, sum(gas_nm_tri * ifnull(deflator, 1)) AS in_kind
FROM gastos_persona LEFT JOIN price_deflators USING (anio)
GROUP BY ALL
