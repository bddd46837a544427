-- needs: valid_visits
SELECT DISTINCT provider_id FROM valid_visits
