"""Employee stress survey: roster, tests and questions, scoring, and results by role and department."""
