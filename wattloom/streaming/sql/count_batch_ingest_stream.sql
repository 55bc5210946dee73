SELECT device, (send_no + 59) // 60 AS batch_no, ((send_no - 1) % 60 + 1)::INT AS row_no,
       sensor_id, sensor_timestamp, sensor_energy_value, batch_no = n_good // 60 AS in_snapshot
FROM {{good_lines}}
WHERE layout = 'batch' AND batch_no <= n_good // 60
