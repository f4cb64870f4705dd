SELECT row_no,
       if(min(COLUMNS('^(o3|co|so2|no2)_.*')) OVER () = max(COLUMNS('^(o3|co|so2|no2)_.*')) OVER (),
          COLUMNS('^(o3|co|so2|no2)_.*') * 0,
          (COLUMNS('^(o3|co|so2|no2)_.*') - avg(COLUMNS('^(o3|co|so2|no2)_.*')) OVER ())
              / stddev_pop(COLUMNS('^(o3|co|so2|no2)_.*')) OVER ()) AS "\0"
FROM {{clean_readings}}
