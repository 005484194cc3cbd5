SELECT * FROM delivered_titles
