-- needs: patients_quarantine
SELECT * FROM patients_quarantine
