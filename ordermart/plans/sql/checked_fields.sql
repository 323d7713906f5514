-- The fields that validation looks at. The replay puts repaired ones in their place.
SELECT * FROM message_fields
