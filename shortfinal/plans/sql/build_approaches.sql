WITH airports AS ${lisbon}
SELECT * FROM ${airport_approaches}
