"""Academic table schemas and the layout of their source workbook."""

from tallyhouse.sources.loading import Layout, TableSheet
from tallyhouse.sources.tables import Table, lookup_table

LEVELS = lookup_table("level_of_education")
DIRECTIONS = lookup_table("direction")
FORMS = lookup_table("types_of_training")
STUDENT = Table(
    "student",
    """id_student bigint, id_level bigint, id_direction bigint, id_type bigint, surname string, first_name string,
    patronymic string, average_score double""",
)

ACADEMIC_WORKBOOK = Layout(
    "academic",
    (
        TableSheet(LEVELS),
        TableSheet(DIRECTIONS),
        TableSheet(FORMS, generate_keys=False),
        TableSheet(
            STUDENT,
            optional=("id_level", "id_direction", "id_type", "patronymic"),
            generate_keys=False,
        ),
    ),
)
