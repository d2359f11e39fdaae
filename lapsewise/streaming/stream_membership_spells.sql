-- uses: membership_spells
SELECT * FROM membership_spells
