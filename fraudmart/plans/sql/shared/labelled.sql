-- Dated rows with their neighbours, the five conditions and the first rule met.
-- Arguments: enriched rows, and their column with the last load day that is visible.
WITH sequenced AS (
    SELECT *,
           lead(this) OVER card AS after,
           lag(this, 1) OVER card AS back_1,
           lag(this, 2) OVER card AS back_2,
           lag(this, 3) OVER card AS back_3
    FROM (
        SELECT *, CASE WHEN card_num IS NOT NULL THEN {
            'id': trans_id, 'time': trans_date, 'amt': amt, 'result': oper_result,
            'city': terminal_city
        } END AS this
        FROM $1
        WHERE trans_date IS NOT NULL
    )
    WINDOW card AS (PARTITION BY $2, card_num ORDER BY seq_no)
), measured AS (
    SELECT *,
           CASE WHEN after.city != this.city THEN after.time - this.time END AS city_gap,
           CASE WHEN [back_3.result, back_2.result, back_1.result, this.result]
                     IS NOT DISTINCT FROM ['REJECT', 'REJECT', 'REJECT', 'SUCCESS']
                 AND this.amt < back_1.amt AND back_1.amt < back_2.amt AND back_2.amt < back_3.amt
                THEN back_1.time - back_3.time END AS reject_span
    FROM sequenced
), tested AS (
    SELECT *,
           (passport_valid_to::TIMESTAMP < trans_date) IS TRUE AS expired_passport,
           EXISTS (
               SELECT 1 FROM blacklist_sheets b
               WHERE b.passport = passport_num AND b.update_dt <= $2
           ) AS blacklisted,
           (trans_day > valid_to) IS TRUE AS expired_contract,
           (city_gap < INTERVAL 1 HOUR) IS TRUE AS city_change,
           (reject_span <= INTERVAL 20 MINUTE) IS TRUE AS amount_guessing
    FROM measured
)
SELECT *, list_position(
    [expired_passport OR blacklisted, expired_contract, city_change, amount_guessing], true
)::VARCHAR AS event_type
FROM tested
