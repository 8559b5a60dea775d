"""Every job that has a SQL statement of its result equals DuckDB running it,
on the smallest tables and on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from sparkwright.jobs import landing as lj
from sparkwright.jobs import notables as nj
from sparkwright.jobs import people as pj
from sparkwright.jobs import points as gj
from sparkwright.jobs import specimens as sj
from sparkwright.jobs import warehouse as wj
from tests.sqlcheck import assert_same_as_sql

CASES = [
    (wj.load_sales_staging, wj.LOAD_SALES_STAGING_SQL),
    (wj.sales_staging_quarantine, wj.SALES_QUARANTINE_SQL),
    (wj.typed_sales, wj.TYPED_SALES_SQL),
    (wj.release_detail_view, wj.RELEASE_DETAIL_SQL),
    (wj.validate_warehouse_constraints, wj.VALIDATE_CONSTRAINTS_SQL),
    (wj.profit_by_region, wj.PROFIT_BY_REGION_SQL),
    (wj.genre_profit, wj.GENRE_PROFIT_SQL),
    (wj.genre_rank, wj.GENRE_RANK_SQL),
    (wj.published_releases, wj.PUBLISHED_RELEASES_SQL),
    (wj.platform_year_sales, wj.PLATFORM_YEAR_SALES_SQL),
    (wj.publisher_share_by_region, wj.PUBLISHER_SHARE_BY_REGION_SQL),
    (wj.missing_dimension_values, wj.MISSING_DIMENSION_VALUES_SQL),
    (wj.add_releases, wj.ADD_RELEASES_SQL),
    (wj.grow_sales_warehouse, wj.GROW_SALES_WAREHOUSE_SQL),
    (lj.profile_landed_files, lj.PROFILE_LANDED_FILES_SQL),
    (pj.people_with_seven_children, pj.PEOPLE_WITH_SEVEN_CHILDREN_SQL),
    (pj.children_of_seven, pj.CHILDREN_OF_SEVEN_SQL),
    (pj.ca_six_children, pj.CA_SIX_CHILDREN_SQL),
    (pj.ca_six_or_seven_children, pj.CA_SIX_OR_SEVEN_CHILDREN_SQL),
    (pj.children_name_match, pj.CHILDREN_NAME_MATCH_SQL),
    (pj.count_by_children, pj.COUNT_BY_CHILDREN_SQL),
    (pj.salary_by_state, pj.SALARY_BY_STATE_SQL),
    (pj.salary_in_state, pj.SALARY_IN_STATE_SQL),
    (pj.midwest_salary_stats, pj.MIDWEST_SALARY_STATS_SQL),
    (pj.high_salary_states, pj.HIGH_SALARY_STATES_SQL),
    (pj.midwest_high_salary_states, pj.MIDWEST_HIGH_SALARY_STATES_SQL),
    (pj.find_person_by_pid, pj.FIND_PERSON_BY_PID_SQL),
    (pj.people_by_salary, pj.PEOPLE_BY_SALARY_SQL),
    (pj.update_first_person_state, pj.UPDATE_FIRST_PERSON_STATE_SQL),
    (pj.update_all_people_state, pj.UPDATE_ALL_PEOPLE_STATE_SQL),
    (pj.delete_people_in_state, pj.DELETE_PEOPLE_IN_STATE_SQL),
    (nj.parse_notables, nj.PARSE_NOTABLES_SQL),
    (nj.notable_field_profile, nj.NOTABLE_FIELD_PROFILE_SQL),
    (nj.delete_first_notable_by_name, nj.DELETE_FIRST_NOTABLE_SQL),
    (nj.delete_notables_matching, nj.DELETE_NOTABLES_MATCHING_SQL),
    (nj.rename_first_notable, nj.RENAME_FIRST_NOTABLE_SQL),
    (nj.update_notables_gender, nj.UPDATE_NOTABLES_GENDER_SQL),
    (nj.delete_notables_born_after, nj.DELETE_NOTABLES_BORN_AFTER_SQL),
    (nj.find_notables_by_names, nj.FIND_NOTABLES_BY_NAMES_SQL),
    (nj.first_notable_with_birth, nj.FIRST_NOTABLE_WITH_BIRTH_SQL),
    (nj.edit_notables, nj.EDIT_NOTABLES_SQL),
    (gj.load_geo_points, gj.LOAD_GEO_POINTS_SQL),
    (gj.close_pairs, gj.CLOSE_PAIRS_SQL),
    (gj.close_pair_counts, gj.CLOSE_PAIR_COUNTS_SQL),
    (gj.point_clusters, gj.POINT_CLUSTERS_SQL),
    (gj.points_by_cell, gj.POINTS_BY_CELL_SQL),
    (sj.prepare_specimen_training, sj.PREPARE_SPECIMEN_TRAINING_SQL),
    (sj.label_encode_classes, sj.LABEL_ENCODE_CLASSES_SQL),
    (sj.index_specimen_categories, sj.INDEX_SPECIMEN_CATEGORIES_SQL),
    (sj.split_specimens, sj.SPLIT_SPECIMENS_SQL),
    (sj.write_stream_batches, sj.WRITE_STREAM_BATCHES_SQL),
    (sj.train_decision_tree, sj.TRAIN_DECISION_TREE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert_same_as_sql(job(spark, root), root, sql)
