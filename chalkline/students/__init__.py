"""Processing of the large student-level inputs: enrolment, demographics, language and state tests.

The data can be heavily skewed toward one school or one placeholder ID. Student rows are therefore
first reduced with map-side partial aggregation, and are never partitioned by school.
"""
