WITH {common}
SELECT tn, fp, fn, tp FROM confusion
