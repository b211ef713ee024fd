WITH RECURSIVE operations AS (
    SELECT card_num, seq_no, trans_id, trans_date, amt, oper_result
    FROM {{enriched_fact}}
    WHERE trans_date IS NOT NULL
), chains AS (
    SELECT card_num, seq_no, trans_id, trans_date, amt, 0 AS reject_count,
           trans_date AS first_reject_at, amt AS first_amt
    FROM operations
    WHERE oper_result = 'SUCCESS'
    UNION ALL
    SELECT c.card_num, c.seq_no, c.trans_id, c.trans_date, c.amt, reject_count + 1, o.trans_date,
           o.amt
    FROM chains c
    JOIN operations o ON o.card_num = c.card_num AND o.seq_no = c.seq_no - reject_count - 1
    WHERE o.oper_result = 'REJECT' AND o.amt > first_amt
      AND c.trans_date - o.trans_date <= INTERVAL 20 MINUTE
)
SELECT trans_id, trans_date, card_num, amt, reject_count, first_reject_at, first_amt
FROM chains
QUALIFY reject_count = max(reject_count) OVER (PARTITION BY card_num, seq_no) AND reject_count >= 3
