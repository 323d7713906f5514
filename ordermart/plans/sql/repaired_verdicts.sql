-- Validation of the repaired messages.
-- given: checked_fields = repaired_fields
SELECT * FROM validate_events
