SELECT * FROM topics
