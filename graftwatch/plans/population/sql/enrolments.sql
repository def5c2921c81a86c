SELECT DISTINCT patient_id, center, organ FROM form_facts WHERE contains(file_path, 'General')
