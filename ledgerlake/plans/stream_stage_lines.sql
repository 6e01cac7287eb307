-- The staged table after streaming every raw line: warehouse staging of all of them.
SELECT * FROM ({stage_warehouse})
