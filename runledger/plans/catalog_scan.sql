-- The nation table as read through the catalog.
SELECT * FROM nation
