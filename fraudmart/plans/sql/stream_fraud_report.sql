SELECT * FROM {{fraud_mart_replay}}
