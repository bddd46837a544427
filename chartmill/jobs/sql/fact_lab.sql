-- needs: judged_labs
SELECT * EXCLUDE (failed) FROM judged_labs WHERE failed IS NULL
