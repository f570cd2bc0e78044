SELECT count(*) AS count FROM ${silver}
