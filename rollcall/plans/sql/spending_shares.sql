-- uses: price_deflators
SELECT * EXCLUDE (stratum_weight), (paid + in_kind) / stratum_weight AS per_household,
       (paid + in_kind) / nullif(sum(paid + in_kind) OVER (PARTITION BY anio, est_socio), 0) AS share
FROM (
    SELECT anio, est_socio, if(regexp_matches(clave, '^ *[A-Za-z]'), upper(trim(clave)[1]), '?') AS category,
           count(DISTINCT (folioviv, foliohog)) AS households, any_value(stratum_weight) AS stratum_weight,
           sum(ifnull(gasto_tri, 0) * ifnull(deflator, 1) * factor) AS paid,
           sum(ifnull(gas_nm_tri, 0) * ifnull(deflator, 1) * factor) AS in_kind
    FROM (SELECT *, sum(factor) OVER (PARTITION BY anio, est_socio) AS stratum_weight FROM hogares WHERE factor > 0)
    JOIN gastos_hogar USING (folioviv, foliohog, anio)
    LEFT JOIN price_deflators USING (anio)
    GROUP BY ALL
)
