-- Feature rows of one airline, compared exactly.
SELECT * FROM flight_features WHERE airline_name = 'Skarvel Air'
