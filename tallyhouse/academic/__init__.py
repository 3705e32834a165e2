"""Student records: workbook ingestion, enrolment counts, score reports, scholarships and duplicate detection."""
