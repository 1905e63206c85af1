-- uses: panel_editions
SELECT * EXCLUDE (edition) FROM panel_editions WHERE edition = 'whole'
