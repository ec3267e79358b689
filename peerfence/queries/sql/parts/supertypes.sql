('Activity', 'Organisation', 'Agent', 'SportsLeague', 'Person', 'Athlete', 'Event', 'Place',
 'PopulatedPlace', 'Region', 'Species', 'Eukaryote', 'Location')
