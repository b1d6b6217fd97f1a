-- uses: flat_events
SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM flat_events
