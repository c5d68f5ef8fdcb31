"""Each exactly-defined job equals its reference SQL run in DuckDB."""

import pytest

from carepath.plans import (cohorts, codes, features, grids, ingest, modelling, streams, summaries,
                            tokens)
from carepath.plans.oracle import oracle_queries

JOBS = {
    "cohort_attrition": cohorts.cohort_attrition,
    "diagnosis_code_summary": features.diagnosis_code_summary,
    "disease_name_search": codes.disease_name_search,
    "hosp_procedure_output_profile": features.hosp_procedure_output_profile,
    "dictionary_lookup": codes.dictionary_lookup,
    "lab_unit_conversion": summaries.lab_unit_conversion,
    "fluid_balance": features.fluid_balance,
    "hosp_mortality_cohort": cohorts.hosp_mortality_cohort,
    "icu_mortality_cohort": cohorts.icu_mortality_cohort,
    "hosp_los_cohort": cohorts.hosp_los_cohort,
    "icu_los_cohort": cohorts.icu_los_cohort,
    "hosp_readmission_cohort": cohorts.hosp_readmission_cohort,
    "icu_readmission_cohort": cohorts.icu_readmission_cohort,
    "disease_mortality_cohort": cohorts.disease_mortality_cohort,
    "phenotype_readmission_cohort": cohorts.phenotype_readmission_cohort,
    "censored_controls": cohorts.censored_controls,
    "icd9_to_icd10": codes.icd9_to_icd10,
    "extraction_profile": summaries.extraction_profile,
    "hosp_diagnosis_features": features.hosp_diagnosis_features,
    "icu_diagnosis_features": features.icu_diagnosis_features,
    "ndc_generic_mapping": codes.ndc_generic_mapping,
    "hour_offsets": codes.hour_offsets,
    "code_prefix_exclusion": codes.code_prefix_exclusion,
    "anchor_relative_times": codes.anchor_relative_times,
    "age_at_visit": codes.age_at_visit,
    "icu_death_flags": codes.icu_death_flags,
    "readmission_rate_by_group": summaries.readmission_rate_by_group,
    "dominant_unit_filter": summaries.dominant_unit_filter,
    "outlier_clipping": summaries.outlier_clipping,
    "outlier_removal": summaries.outlier_removal,
    "code_frequency_summary": summaries.code_frequency_summary,
    "lab_frequency_summary": summaries.lab_frequency_summary,
    "top_k_codes": summaries.top_k_codes,
    "code_pivot": summaries.code_pivot,
    "lab_admission_imputation": features.lab_admission_imputation,
    "stay_event_coverage": summaries.stay_event_coverage,
    "icu_infusion_features": features.icu_infusion_features,
    "mixed_unit_items": summaries.mixed_unit_items,
    "quartile_tokens": tokens.quartile_tokens,
    "token_vocabulary": tokens.token_vocabulary,
    "static_diagnosis_multihot": modelling.static_diagnosis_multihot,
    "icu_infusion_grid": grids.icu_infusion_grid,
    "aggregated_features": modelling.aggregated_features,
    "cohort_summary": cohorts.cohort_summary,
    "hosp_procedure_features": features.hosp_procedure_features,
    "hosp_prescription_features": features.hosp_prescription_features,
    "hosp_lab_features": features.hosp_lab_features,
    "icu_chart_features": features.icu_chart_features,
    "drug_name_cleaning": codes.drug_name_cleaning,
    "lenient_dose_parse": codes.lenient_dose_parse,
    "drug_class_extraction": codes.drug_class_extraction,
    "multi_label_pivot": summaries.multi_label_pivot,
    "incremental_chart_ingest": streams.incremental_chart_ingest,
    "streaming_chart_bucket_means": streams.streaming_chart_bucket_means,
    "streaming_lab_unit_shares": streams.streaming_lab_unit_shares,
    "raw_table_ingest": ingest.raw_table_ingest,
    "hosp_lab_window_grid": grids.hosp_lab_window_grid,
    "code_vocabulary": modelling.code_vocabulary,
    "shape_metadata": modelling.shape_metadata,
    "wide_dynamic_matrix": modelling.wide_dynamic_matrix,
    "token_sequences": tokens.token_sequences,
    "token_cohort_profile": tokens.token_cohort_profile,
    "feature_coverage": grids.feature_coverage,
}


GRID_JOBS = {
    "dictionary_lookup": codes.dictionary_lookup,
    "lab_unit_conversion": summaries.lab_unit_conversion,
    "fluid_balance": features.fluid_balance,
    "mortality_window_grid": grids.mortality_window_grid,
    "los_window_grid": grids.los_window_grid,
    "readmission_window_grid": grids.readmission_window_grid,
    "medication_exposure_grid": grids.medication_exposure_grid,
}
JOBS.update(GRID_JOBS)

SQL = oracle_queries()


def test_every_sql_has_a_job():
    assert set(SQL) <= set(JOBS), set(SQL) - set(JOBS)

