SELECT *, form NOT IN ('BloodSample', 'OtherSample') AS clinical
FROM (
    SELECT form AS spelling, form
    FROM unnest([
        'General_information', 'Recipient_Information', 'Post-operative_course', 'BImmunosuppressive_Drugs',
        'FImmunosuppressive_Drugs', 'Conditioning_Regimen', 'Vir_Viral_complications', 'Myc_Fungal_complications',
        'Transplant_proceedings_overview', 'Anti_infective_prophylaxis', 'Bac_Bacterial_complications',
        'Par_Parasite_complications', 'BloodSample', 'OtherSample'
    ]) AS t(form)
    UNION ALL
    VALUES
        ('TransplantProcOver', 'Transplant_proceedings_overview'),
        ('AntiInfProphy', 'Anti_infective_prophylaxis'),
        ('BacterialComp', 'Bac_Bacterial_complications'),
        ('ParasiteComp', 'Par_Parasite_complications')
)
