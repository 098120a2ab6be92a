"""DuckDB SQL equivalents of the queries over saved heads."""

# Score every item with every 'features' head, giving the predicted class, its probability and the cross-entropy loss.
_WITH_SCORES = """
WITH outputs AS (
    SELECT model_name, classes, item_id, split, class_name,
        CASE WHEN len(features) = 64 AND len([v FOR v IN features IF isfinite(v)]) = 64 THEN [
            list_dot_product(features::DOUBLE[], head_weight[64 * k + 1 : 64 * k + 64]::DOUBLE[]) + head_bias[k + 1]
            FOR k IN range(len(classes))
        ] END AS logits
    FROM labelled_features JOIN model_checkpoints ON task = 'features'
), peaks AS (
    SELECT *, list_max(logits) AS peak FROM outputs
), scores AS (
    SELECT *, classes[list_position(logits, peak)] AS predicted_class,
        1 / list_sum([exp(v - peak) FOR v IN logits]) AS probability,
        peak - logits[list_position(classes, class_name)] - ln(probability) AS loss
    FROM peaks
)
"""

SCORE_WITH_SAVED_MODEL = f"""{_WITH_SCORES}
SELECT item_id, predicted_class, probability, loss FROM scores WHERE model_name = 'head_v3'
"""

ARGMAX_CLASS = _WITH_SCORES + "SELECT model_name, item_id, predicted_class FROM scores"
CROSS_ENTROPY = _WITH_SCORES + "SELECT model_name, item_id, loss FROM scores"

CLASSIFICATION_METRICS = f"""{_WITH_SCORES}
SELECT model_name, split, count(loss) AS scored, count(*) - count(loss) AS skipped, avg(loss) AS mean_loss,
    avg((predicted_class = class_name)::INTEGER) FILTER (loss IS NOT NULL) AS accuracy
FROM scores GROUP BY ALL
"""

CONFUSION_MATRIX = f"""{_WITH_SCORES}
SELECT *, item_count / sum(item_count) OVER (PARTITION BY model_name, class_name) AS share_of_class,
    item_count / sum(item_count) OVER (PARTITION BY model_name, predicted_class) AS share_of_predicted
FROM (
    SELECT model_name, class_name, predicted_class, count(*) AS item_count
    FROM scores WHERE split = 'val' AND class_name IS NOT NULL AND predicted_class IS NOT NULL GROUP BY ALL
)
"""

BEST_EPOCH = """
SELECT run_id, first(epoch ORDER BY val_acc DESC, epoch) AS epoch, max(val_acc) AS val_acc
FROM training_history WHERE val_acc > 0 AND NOT isnan(val_acc) GROUP BY run_id
"""
