"""DuckDB SQL that resumes training from the latest checkpoint for three full-batch epochs."""

from moodtide.plans.evaluation_sql import evaluation_rows_sql, loss_log_sql
from moodtide.plans.labelled_set_sql import TRAINING_EXAMPLE_ENCODING
from moodtide.plans.scoring_sql import LATEST_CHECKPOINT, unpivot_weights_sql


def next_epoch_sql(weights_table: str) -> str:
    return f"""
    SELECT epoch + 1 AS epoch, token, emotion_id,
           weight - coalesce(gradient, 0) - if(token = '<bias>', 0, 0.01 * weight) AS weight
    FROM {weights_table} LEFT JOIN (
        SELECT token, emotion_id, sum(probability - truth::INT) / (SELECT count(*) FROM examples) AS gradient
        FROM ({evaluation_rows_sql(f"SELECT * FROM {weights_table}")})
        JOIN (SELECT text_id, unnest(tokens || ['<bias>']) AS token FROM examples) USING (text_id)
        GROUP BY token, emotion_id
    ) USING (token, emotion_id)
    """


CLASSIFIER_TRAINING_RESUME = f"""
WITH examples AS (SELECT * FROM ({TRAINING_EXAMPLE_ENCODING}) WHERE split = 'train'),
saved AS ({unpivot_weights_sql(LATEST_CHECKPOINT)}),
after_one AS ({next_epoch_sql("saved")}),
after_two AS ({next_epoch_sql("after_one")}),
after_three AS ({next_epoch_sql("after_two")}),
epochs AS (FROM saved UNION ALL FROM after_one UNION ALL FROM after_two UNION ALL FROM after_three)
SELECT epoch, train_loss, validation_loss, weight_norm
FROM ({loss_log_sql("SELECT * FROM epochs")})
JOIN (SELECT epoch, sqrt(sum(weight * weight)) AS weight_norm FROM epochs GROUP BY epoch) USING (epoch)
"""
