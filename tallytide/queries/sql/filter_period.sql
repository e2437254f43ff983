SELECT * FROM source_facts WHERE ts >= 1754475000 AND ts < 1755510000
