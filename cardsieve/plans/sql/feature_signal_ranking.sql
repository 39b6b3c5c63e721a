-- ROC-AUC of each feature over the train split.
WITH train AS (
    SELECT is_fraud, COLUMNS(f.* EXCLUDE (source, row_id, cc_num, category, is_fraud, trans_date_trans_time))::DOUBLE
    FROM all_features f SEMI JOIN (SELECT * FROM split_rows WHERE split = 'train') USING (source, row_id)),
cells AS (
    SELECT feature, round(raw, 9) AS x, if(raw IS NULL, NULL, is_fraud) AS is_fraud
    FROM train UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (is_fraud))))),
ranked AS (
    SELECT *,
        sum(1 - is_fraud) OVER (PARTITION BY feature ORDER BY x)
            - sum(1 - is_fraud) OVER (PARTITION BY feature, x) / 2 AS beaten
    FROM cells)
SELECT feature, count(x) AS n_rows, sum(is_fraud * beaten) / nullif(sum(is_fraud) * sum(1 - is_fraud), 0) AS roc_auc,
    row_number() OVER (ORDER BY round(abs(roc_auc - 0.5), 14) DESC NULLS LAST, feature)::INT AS signal_rank
FROM ranked GROUP BY feature
