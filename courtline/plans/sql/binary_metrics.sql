WITH {common}
SELECT tp / nullif(tp + fn, 0)::DOUBLE AS sensitivity, tn / nullif(tn + fp, 0)::DOUBLE AS specificity,
       tp / nullif(tp + fp, 0)::DOUBLE AS precision, tn / nullif(tn + fn, 0)::DOUBLE AS npv,
       (tp + tn) / nullif(tp + tn + fp + fn, 0)::DOUBLE AS accuracy
FROM confusion
