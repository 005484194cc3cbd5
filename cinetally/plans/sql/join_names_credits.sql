SELECT * FROM named_credits
