SELECT target, county_fips, anchor_year,
       (('0x' || left(md5('42|' || county_fips || '|' || anchor_year), 8))::BIGINT % 100)::INT AS bucket,
       CASE WHEN bucket < 70 THEN 'train' WHEN bucket < 85 THEN 'validation' ELSE 'test' END AS split
FROM {{county_training_samples}}
