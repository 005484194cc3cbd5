SELECT * FROM listed_credits
