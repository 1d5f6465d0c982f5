SELECT state, vaccine, count, rank FROM {{ top_vaccines_by_state }}
